{{appended_trips}}
