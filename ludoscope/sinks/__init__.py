"""Writers: tables published together, and tables that rows are merged into."""
