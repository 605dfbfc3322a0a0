"""Data sources and sinks: table definitions, text formats, an external text model and job outputs."""
