"""The ten standard sales reports."""
