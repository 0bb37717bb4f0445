"""Read-only reports for reconciling sources with targets and configuring loads."""
