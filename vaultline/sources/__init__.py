"""Where data comes from and goes to: source extracts, the extract log and stored targets."""
