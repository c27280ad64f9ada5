"""Conflict resolution for requests that claim the same meter name.

Requests have sequential semantics: a claim is granted unless another meter holds the name at that
time, and a meter that gets a new name releases its old one. A claim's outcome can therefore depend
on a chain of earlier outcomes.

Instead of replaying the log in order, each pass resolves in parallel all claims whose outcome does
not depend on earlier pending claims. This always includes the earliest pending claim and all the
losing claims on an available name. Names with no pending claims leave the working set, and passes
continue as long as each one halves it, so the total cost is a few scans.
When progress stalls, claims that cannot be the first after any possible release of their name are
rejected, also in parallel. This prunes large sets of claims blocked on the end of a chain.
Only long dependency chains remain. They are split into connected components that share no owner or
name, and the components are processed in parallel, each one sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from meterlake.operators.components import connected_components
from meterlake.operators.joins import lookup_join
from meterlake.operators.ordered import OrderedGroups, max_before, min_after
from meterlake.session import shuffle_partitions
from meterlake.sources.scratch import materialise, materialise_and_count

MIN_TIME = -(1 << 63)
MAX_TIME = (1 << 63) - 1
CLAIM_COLUMNS = ("at", "owner", "name", "granted", "until")
# Minimum passes, even with little progress: one may release a popular name and the next grant it.
_PASSES = 2
# Above this count, an owner's pending claims collapse into one interval to keep the join linear.
_SINGLE_MOMENTS = 64


def find_rejected_claims(claims: DataFrame) -> DataFrame:
    """Return the time ``at`` of each claim rejected because its name is already taken.

    A claim is an ``owner`` requesting a ``name`` at the unique time ``at``; ``until`` is when that
    owner ceases to exist, or ``MAX_TIME``. ``granted`` is null, except for names held since
    ``MIN_TIME``, where it is true.
    """
    claims, size = materialise_and_count(claims.select(*CLAIM_COLUMNS))
    by_owner = OrderedGroups.of(claims, ["owner"], ["at"], size)
    by_name = OrderedGroups.of(claims, ["name"], ["at"], size)
    is_rejected = col("granted").eqNullSafe(False)

    rejected_dfs = []

    def record_rejections(evaluated: DataFrame) -> tuple[DataFrame, int]:
        pending_metrics = Observation()
        evaluated = materialise(
            evaluated.observe(
                pending_metrics, count_if(isnull("granted")).alias("claims")
            )
        )
        rejected_dfs.append(evaluated.filter(is_rejected).select("at"))
        return evaluated.filter(~is_rejected), pending_metrics.get["claims"]

    for passes in count(1):
        claims, num_pending = record_rejections(
            _resolve_claims(_get_contested_claims(claims, by_owner), by_name)
        )
        if passes >= _PASSES and 2 * num_pending > size:
            claims, num_pending = record_rejections(
                _reject_blocked_claims(
                    materialise(_get_contested_claims(claims, by_owner)), by_name
                )
            )
        if not num_pending or (passes >= _PASSES and 2 * num_pending > size):
            break
        size = num_pending
    if num_pending:
        groups = independent_groups(
            materialise(_get_contested_claims(claims, by_owner))
        )
        rejected_dfs.append(
            materialise(groups.mapInArrow(_resolve_sequentially, "at bigint"))
        )
    return reduce(DataFrame.union, rejected_dfs)


def independent_groups(claims: DataFrame) -> DataFrame:
    """Add each claim's ``component``, repartition by it and sort each component by time."""
    owner_node, name_node = (
        xxhash64(lit(column), column) for column in ("owner", "name")
    )
    edges = claims.withColumns({"node": owner_node, "other": name_node})
    components = connected_components(edges.select("node", "other"))
    return (
        lookup_join(edges, components, "node")
        .repartition(shuffle_partitions(claims.sparkSession), "component")
        .sortWithinPartitions("component", "at")
        .select("component", *CLAIM_COLUMNS)
    )


def _get_contested_claims(claims: DataFrame, by_owner: OrderedGroups) -> DataFrame:
    """Return the claims that can still affect an outcome, with bounds on their release times.

    A name is held at most ``until`` the owner's next granted claim, and at least until its next
    pending one. ``lead`` and ``open_from`` are the owner and time of the name's first pending claim.
    """
    at = col("at")
    is_pending = col("granted").isNull()
    with_bounds = by_owner.running(
        claims,
        next_granted=min_after(when(col("granted"), at)),
        next_open=min_after(when(is_pending, at)),
    ).withColumn("until", least("until", "next_granted"))
    first_pending = (
        claims.filter(is_pending)
        .groupBy("name")
        .agg(F.min(at).alias("open_from"), min_by("owner", at).alias("lead"))
    )
    return (
        lookup_join(with_bounds, first_pending, "name")
        .filter(col("until") > col("open_from"))
        .withColumn("surely_until", least("until", "next_open"))
        .select(*CLAIM_COLUMNS, "lead", "open_from", "surely_until")
    )


def _resolve_claims(contested: DataFrame, by_name: OrderedGroups) -> DataFrame:
    """Reject claims on names that are definitely held; grant those no other owner could hold.

    A ``lead`` with no earlier competitor gets the name, so it counts as the holder in the same pass.
    """
    at = col("at")
    until = col("until")
    is_lead = col("owner") == col("lead")
    with_history = by_name.running(
        contested,
        surely_held=max_before(when(col("granted"), col("surely_until"))),
        maybe_held=max_before(until),
        maybe_held_against_lead=max_before(when(~is_lead, until)),
        held_before_lead=max_before(when(~is_lead & (at < col("open_from")), until)),
        held_by_lead=max_before(when(at == col("open_from"), col("surely_until"))),
    )
    held_until = greatest(
        "surely_held", when(isnull("held_before_lead"), col("held_by_lead"))
    )
    contested_until = when(is_lead, col("maybe_held_against_lead")).otherwise(
        col("maybe_held")
    )
    decision = when(held_until > at, False).when(
        contested_until.isNull() | (contested_until <= at), True
    )
    return with_history.withColumn("granted", coalesce("granted", decision)).select(
        *CLAIM_COLUMNS
    )


def _reject_blocked_claims(contested: DataFrame, by_name: OrderedGroups) -> DataFrame:
    """Reject claims whose name can be neither available nor already held by the same owner.

    After any claim, granted or not, the name has a holder. The next claim can therefore acquire it
    only if it may have been released in between.
    """
    at, freed_by = col("at"), col("freed_by")
    claims = contested.select("name", "at", struct(*CLAIM_COLUMNS).alias("claim"))
    events = (
        claims.unionByName(_get_release_intervals(contested), allowMissingColumns=True)
        .groupBy("name", "at")
        .agg(F.max("claim").alias("claim"), F.max(freed_by).alias("freed_by"))
    )
    is_claim = isnotnull("claim")
    with_history = by_name.running(
        events, previous=max_before(when(is_claim, at)), freed=max_before(freed_by)
    )
    may_be_available = isnull("previous") | (
        greatest("freed", freed_by) > col("previous")
    )
    eligible_at = when(col("claim.granted") | may_be_available, at).alias("chance")
    with_eligibility = materialise(
        with_history.filter(is_claim).select("claim.*", eligible_at)
    )
    first_eligible = with_eligibility.groupBy("name", "owner").agg(
        F.min("chance").alias("first_chance")
    )
    decision = when(at < coalesce("first_chance", lit(MAX_TIME)), False)
    joined = lookup_join(with_eligibility, first_eligible, ["name", "owner"])
    return joined.withColumn("granted", coalesce("granted", decision)).select(
        *CLAIM_COLUMNS
    )


def _get_release_intervals(contested: DataFrame) -> DataFrame:
    """Return intervals (name, at, freed_by), mostly instants, in which a name may be released.

    A holder releases its name at ``until``, or earlier through one of its pending claims.
    """
    at, until = col("at"), col("until")
    pending = contested.filter(isnull("granted")).select("owner", "at")
    intervals = (
        lookup_join(pending, pending.groupBy("owner").count(), "owner")
        .groupBy("owner", when(col("count") <= _SINGLE_MOMENTS, at).alias("moment"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
    )
    early_releases = (
        lookup_join(contested, intervals, "owner")
        .filter((col("last") > at) & (col("first") < until))
        .select("name", greatest("first", "surely_until"), least("last", until))
    )
    final_releases = contested.filter(until < MAX_TIME).select(
        "name", until.alias("at"), until
    )
    return early_releases.union(final_releases).toDF("name", "at", "freed_by")


def _resolve_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the times of rejected claims. Within a component, outcomes depend on earlier ones."""
    current_component = None
    last_holder_by_name = {}
    name_by_owner = {}
    for batch in batches:
        rejected = []
        for component, at, owner, name, granted, until in zip(
            *batch.to_pydict().values()
        ):
            if component != current_component:
                current_component = component
                last_holder_by_name = {}
                name_by_owner = {}
            holder, held_until = last_holder_by_name.get(name, (owner, at))
            if (
                granted
                or holder == owner
                or held_until <= at
                or name_by_owner[holder] != name
            ):
                last_holder_by_name[name], name_by_owner[owner] = (owner, until), name
            else:
                rejected.append(at)
        yield pa.record_batch({"at": pa.array(rejected, pa.int64())})
