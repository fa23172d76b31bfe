"""DataFrame-to-DataFrame operators: reports, integrity checks, workflows and table changes."""
