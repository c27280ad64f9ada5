$replayed_from(consumption)
