"""End-to-end jobs. Each reads its stored inputs, applies operators and writes its outputs to a workspace."""
