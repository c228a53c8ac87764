"""Transform raw pages and API replies into accounts, libraries, friend lists and crawl reports."""
