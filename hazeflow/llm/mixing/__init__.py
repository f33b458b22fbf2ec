"""Mix sources to target weights using only built-in DataFrame functions."""
