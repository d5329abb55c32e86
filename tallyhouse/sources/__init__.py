"""Reading sources and writing warehouse tables."""
