"""Channel lists, the rosters derived from them and the chat readers for tracked channels."""
