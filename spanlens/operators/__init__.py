"""DataFrame -> DataFrame operators over spans, traces, dependency edges, logs and records."""
