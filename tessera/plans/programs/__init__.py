"""Stand-alone programs that jobs run over piped rows."""
