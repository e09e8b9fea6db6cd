"""Jobs that build, test and publish the models of a warehouse."""
