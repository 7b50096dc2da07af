"""Statistical models fitted on warehouse tables."""
