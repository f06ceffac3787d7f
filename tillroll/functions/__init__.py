"""Column expressions and scope rules shared by every operator."""
