"""Reports over staged messages and the marts. Each is a function that returns a DataFrame."""
