"""Reading, writing and generating the commerce tables, and the versioned table for merges."""
