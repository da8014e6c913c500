"""Power ratings computed jointly over the full schedule."""
