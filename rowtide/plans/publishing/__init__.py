"""Capturing changes to a topic, relaying them and inspecting topics."""
