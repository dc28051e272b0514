"""Business operators. Each takes DataFrames and explicit parameters and
returns a DataFrame; none reads files or the clock."""
