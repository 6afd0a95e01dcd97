"""Sources and sinks: line corpora, the load log, SequenceFiles, step tables and the report."""
