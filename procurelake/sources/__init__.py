"""Sources and sinks: attempt logs, dimensions, lake files and BI exports."""
