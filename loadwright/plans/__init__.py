"""Load planning from manifests: load modes, start points, validation and dependency order."""
