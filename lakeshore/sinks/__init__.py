"""Writers: CSV exports, warehouse tables (append, atomic replace), JDBC, object files."""
