"""Reports and models on conversion paths: channels, routes, order values and peer groups."""
