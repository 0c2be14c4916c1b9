"""The gated and accumulating imports, their individual stages and their downstream jobs."""
