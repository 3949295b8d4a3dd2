"""Data I/O: schema definitions, source CSV files, persisted tables, reports and temporary storage."""
