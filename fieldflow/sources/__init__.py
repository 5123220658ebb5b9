"""Sources and sinks: the landing zone, the partitioned store and file listings."""
