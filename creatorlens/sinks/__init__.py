"""Writers for the daily tables, processed files and quarantine folders."""
