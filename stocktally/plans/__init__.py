"""End-to-end batch jobs: imports, audits and stock table maintenance."""
