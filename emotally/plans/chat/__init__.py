"""Parse raw lines and records into messages, tokens and emote hits."""
