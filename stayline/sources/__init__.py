"""Reading exports and their delivery metadata, and writing warehouse tables."""
