"""DataFrame-to-DataFrame transforms; they accept batch and streaming input alike
unless their docstring says they need a global order or several passes."""
