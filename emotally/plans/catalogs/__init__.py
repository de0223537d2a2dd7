"""Emote sets, the dictionary and the full catalogue."""
