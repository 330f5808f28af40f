"""Sources and sinks: table loading, request planning, the fetch job, writers."""
