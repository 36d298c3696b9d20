"""Analytics on the user comment graph: influence, mutual groups and reach."""
