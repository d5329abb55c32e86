"""Structured Streaming loads: each micro-batch runs the same batch steps, with the
warehouse tables as the only state besides the stream checkpoint. No watermark is
set: data of any age loads."""
