"""Sources and sinks: files in object stores, JDBC databases, warehouse tables, message buses."""
