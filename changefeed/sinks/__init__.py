"""Writers of job results: idempotent tables and message feeds."""
