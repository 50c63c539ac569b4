"""Transform landed search responses into published messages and detail calls."""
