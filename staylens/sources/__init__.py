"""Raw table readers, staging loads and table sinks."""
