"""Sources and sinks: the customer snapshot, the change feed, the review log and table I/O."""
