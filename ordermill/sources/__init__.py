"""Data I/O: explicit schemas, CSV inputs, the landing folder and warehouse tables."""
