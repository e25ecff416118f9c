"""DataFrame-to-DataFrame transformations for the data lake. Jobs publish the results."""
