"""I/O for input files, warehouse tables, web services and databases."""
