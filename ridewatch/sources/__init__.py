"""Sources and sinks: tables, topics (Kafka or file transport), JSON files and the lake."""
