"""Sources and sinks: landed feeds, files, topics, the table store and SQL databases."""
