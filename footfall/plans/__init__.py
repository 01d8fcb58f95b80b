"""Jobs: reports over stored tables, ingest, history maintenance and the relational staging flow."""
