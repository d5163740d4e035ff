"""Job configuration: YAML files, stored config entries and table specs."""
