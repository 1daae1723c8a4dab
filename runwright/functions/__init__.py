"""Column-level helpers and the rule tables the operators apply."""
