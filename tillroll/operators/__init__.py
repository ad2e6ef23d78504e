"""Generic DataFrame operators the retail models are composed from."""
