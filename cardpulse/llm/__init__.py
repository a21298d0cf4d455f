"""Jobs that turn a crawl of documents into training data: cleaning, duplicate
removal, decontamination, scoring, tokenising, packing and sharding."""
