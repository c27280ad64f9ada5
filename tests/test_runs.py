from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, nullif

from meterlake.operators.ordered import OrderedGroups
from meterlake.operators.runs import RunSpec, find_runs
from meterlake.schemas import POWER, READINGS, TIME_ORDER
from tests.building import NEW_YEAR, make_df, make_reading, collect_tuples


def find_runs_sequentially(rows, max_gap, min_samples):
    runs = []
    for row in rows:
        prev_row = runs[-1][-1] if runs else None
        if (
            prev_row
            and (prev_row["meter_id"], prev_row["voltage"])
            == (row["meter_id"], row["voltage"])
            and row["reading_ts"] - prev_row["reading_ts"] <= max_gap
        ):
            runs[-1].append(row)
        else:
            runs.append([row])
    return sorted(
        (
            run[0]["reading_id"],
            run[-1]["reading_ts"],
            len(run),
            sum(row[POWER] for row in run),
        )
        for run in runs
        if run[0]["voltage"] and len(run) >= min_samples
    )


@pytest.mark.parametrize(("max_gap_minutes", "min_samples"), [(5, 1), (None, 8)])
def test_finds_runs_that_cross_or_end_at_block_boundaries(
    spark, as_if_large, configure, max_gap_minutes, min_samples
):
    configure("spark.sql.shuffle.partitions", 100)
    rng, rows = Random(10), []
    for meter_id, count in ((1, 900), (2, 200), (3, 9), (4, 1)):
        reading_ts, voltage = NEW_YEAR, 1.0
        for _ in range(count):
            reading_ts += timedelta(minutes=rng.choice((0, 1, 5) * 9 + (6,)))
            voltage = rng.choice((voltage,) * 12 + (0.0, 1.0, 2.0))
            rows.append(
                make_reading(
                    meter_id,
                    reading_ts,
                    rng.randrange(9),
                    voltage,
                    reading_id=len(rows),
                )
            )

    # Compute block boundaries before filtering so that some blocks are empty.
    series = OrderedGroups.of(make_df(spark, READINGS, rows), ["meter_id"], TIME_ORDER)
    rows = [row for row in rows if row["reading_id"] % 50 >= 7]
    run_specs = {"voltage": RunSpec(nullif("voltage", lit(0)), col(POWER))}
    runs_df = find_runs(
        make_df(spark, READINGS, rows), series, run_specs, max_gap_minutes, min_samples
    )

    max_gap = timedelta(minutes=max_gap_minutes) if max_gap_minutes else timedelta.max
    expected = find_runs_sequentially(rows, max_gap, min_samples)
    assert len(series.cuts) > 300
    assert (
        collect_tuples(runs_df, "first_reading_id", "run_end", "samples", "total")
        == expected
    )
