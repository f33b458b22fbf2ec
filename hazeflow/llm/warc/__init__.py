"""Reading and writing WARC archives as tables of payload chunks."""
