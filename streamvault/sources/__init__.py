"""Sources and sinks: feed readers (batch, file stream, Kafka) and the parquet table store."""
