"""Published ranking systems and their consensus."""
