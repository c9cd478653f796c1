"""Record sources: live repositories, raw response archives and stored tables."""
