"""Jobs that write to target tables: the scheduled sync, its variants, and repairs."""
