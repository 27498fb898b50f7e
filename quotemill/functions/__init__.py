"""Column expressions that use only built-in functions and behave the same in any ANSI mode."""
