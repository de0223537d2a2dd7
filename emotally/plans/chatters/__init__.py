"""Queries on senders and the graph of channels linked by shared senders."""
