"""Census, host, pricing and lifecycle analytics built on current listing rows."""
