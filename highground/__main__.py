from highground.cli import main

main()
