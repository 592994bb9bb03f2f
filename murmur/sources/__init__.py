"""Tables, topics and object stores."""
