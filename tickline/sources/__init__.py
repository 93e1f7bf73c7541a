"""Sources and sinks: feed decoding and date-partitioned, time-ordered Parquet tables."""
