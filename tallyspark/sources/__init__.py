"""Sources and sinks: table folders, CSV feeds, versioned warehouse tables, JDBC."""
