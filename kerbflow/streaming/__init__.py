"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job returns a configured ``DataStreamWriter``. Start it with a trigger of your choice, or pass
it to :func:`kerbflow.streaming.sinks.run_available_now` to process all available data and stop.

No job uses a watermark, because rows can arrive months late and must still be counted. State stays
bounded because it is keyed by calendar period, feed and location, never by individual trip.
"""
