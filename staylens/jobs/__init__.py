"""Jobs that write: staging loads, the mart build, entity merges, report views and the full refresh."""
