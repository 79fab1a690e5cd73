"""Data sinks: warehouse tables, a relational database, HTTP endpoints and the live ERP."""
